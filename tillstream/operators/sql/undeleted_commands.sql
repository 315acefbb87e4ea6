-- The commands that no del of their key follows.
SELECT * FROM commands c
WHERE NOT EXISTS (SELECT 1 FROM commands d WHERE d.op = 'del' AND d.store_key = c.store_key AND d.n >= c.n)
