-- Reachable accounts among the ids ' 60412, 1234,60412'.
SELECT account_id, name FROM accounts WHERE reachable AND account_id IN ('60412', '1234')
