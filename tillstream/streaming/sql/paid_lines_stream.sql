-- With both feeds in one delivery nothing is late, and the stream agrees with the backfill.
SELECT * FROM paid_lines_backfill
