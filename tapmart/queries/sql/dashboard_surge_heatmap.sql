-- uses: selector_slots
PIVOT (SELECT corridor_id, day_label, printf('h%02d', hour_of_day) AS heading, demand_index FROM selector_slots)
ON heading IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
)
USING first(demand_index)
GROUP BY corridor_id, day_label
