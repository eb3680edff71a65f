SELECT corridor_id, arg_min(corridor_name, line_no) AS corridor_name
FROM taps
WHERE corridor_id IS NOT NULL AND corridor_name IS NOT NULL
GROUP BY corridor_id
