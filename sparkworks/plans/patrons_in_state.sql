-- Patron rows whose stored state is exactly 'CA'.
SELECT patron_id, name, sales, discount, state FROM patrons WHERE state = 'CA'
