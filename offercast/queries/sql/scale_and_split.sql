SELECT seq,
       if(('0x' || md5('42:' || seq)[:8])::BIGINT / 4294967296 < 0.33, 'validation', 'train')
           AS split,
       responded,
       (trans_cnt - m['trans_cnt']) / s['trans_cnt'] AS trans_cnt,
       (avg_spent - m['avg_spent']) / s['avg_spent'] AS avg_spent, prev_resp,
       (reward - m['reward']) / s['reward'] AS reward, social, mobile,
       (age - m['age']) / s['age'] AS age, (income - m['income']) / s['income'] AS income,
       (days_registered - m['days_registered']) / s['days_registered'] AS days_registered, gender_m
FROM (SELECT *, (SELECT m FROM scaler_maps) AS m, (SELECT s FROM scaler_maps) AS s
      FROM complete_training_rows)
