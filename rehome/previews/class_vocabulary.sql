SELECT * EXCLUDE (source_tid) FROM vocabulary WHERE taxonomy = 'class'
