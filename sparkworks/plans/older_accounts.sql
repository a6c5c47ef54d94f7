-- Accounts older than 30.
SELECT account_id, handle, age FROM accounts WHERE age > 30
