SELECT tid, ancestor_tid, distance FROM reaches WHERE tid <> ancestor_tid
