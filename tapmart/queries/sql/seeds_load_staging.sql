SELECT 'stops' AS dimension, stop_id AS id, stop_name AS name, lat, lon FROM stops WHERE stop_id IS NOT NULL
UNION ALL
SELECT 'corridors', corridor_id, corridor_name, NULL, NULL FROM corridors WHERE corridor_id IS NOT NULL
