SELECT nid,
       CASE WHEN COLUMNS('created|changed') BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(COLUMNS('created|changed') * 1000000) END
FROM d_node
