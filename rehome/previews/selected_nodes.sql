SELECT * FROM d_node WHERE type = 'scholarship'
