-- Parts whose summed stock activity in 05 and ADC is not zero.
SELECT p.part_no,
       CAST(SUM(coalesce(s.on_hand, 0) + coalesce(s.reserved, 0) + coalesce(s.in_transit, 0)) AS BIGINT) AS activity
FROM part_master p JOIN stock_levels s ON s.part_no = p.part_no AND trim(s.warehouse) IN ('05', 'ADC')
GROUP BY p.part_no
HAVING SUM(coalesce(s.on_hand, 0) + coalesce(s.reserved, 0) + coalesce(s.in_transit, 0)) <> 0
