SELECT * FROM decoded_events WHERE (event = 'offer received' AND time = 576) IS NOT TRUE
