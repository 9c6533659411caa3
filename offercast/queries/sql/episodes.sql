-- Offer events with the number of their pair's latest receipt, and the views since it.
SELECT *, count(*) FILTER (event = 'offer viewed')
              OVER (PARTITION BY person, offer_id, episode ORDER BY time, seq) AS views_so_far
FROM (SELECT *, count(*) FILTER (event = 'offer received')
                    OVER (PARTITION BY person, offer_id ORDER BY time, seq) AS episode
      FROM offer_events)
