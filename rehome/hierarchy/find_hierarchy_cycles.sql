SELECT up.tid, min(up.ancestor_tid) AS loop_id, count(*) AS loop_size
FROM reaches up JOIN reaches back ON back.tid = up.ancestor_tid AND back.ancestor_tid = up.tid
GROUP BY up.tid
