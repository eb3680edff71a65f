-- uses: dashboard_corridor_surge, dashboard_network_surge
FROM dashboard_corridor_surge UNION ALL BY NAME FROM dashboard_network_surge
