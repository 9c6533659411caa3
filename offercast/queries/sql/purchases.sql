SELECT seq, person, time, amount FROM decoded_events WHERE event = 'transaction'
