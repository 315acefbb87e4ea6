-- Each payment once for every window [w, w + 5) that holds it, w being an even epoch second.
SELECT * FROM (SELECT *, unnest(range(t - 4, t + 1)) AS w FROM payments) WHERE w % 2 = 0
