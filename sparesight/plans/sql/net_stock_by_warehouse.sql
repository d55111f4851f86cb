-- Side-by-side stock of warehouses 05 and ADC for every part of the part master.
SELECT p.part_no,
       a.on_hand AS on_hand_05, a.on_hand - a.reserved AS avail_05, a.in_transit AS in_transit_05,
       b.on_hand AS on_hand_adc, b.on_hand - b.reserved AS avail_adc, b.in_transit AS in_transit_adc
FROM part_master p
LEFT JOIN stock_levels a ON a.part_no = p.part_no AND trim(a.warehouse) = '05'
LEFT JOIN stock_levels b ON b.part_no = p.part_no AND trim(b.warehouse) = 'ADC'
