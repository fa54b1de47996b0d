SELECT loc_num, month,
       row_number() OVER (PARTITION BY loc_num ORDER BY month DESC)::INT AS recency,
       month(month)::INT AS month_num, days
FROM conform_history
QUALIFY recency <= 12 AND count(*) OVER (PARTITION BY loc_num) >= 12
