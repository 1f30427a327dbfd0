SELECT * FROM markets
WHERE exchange_id IN (SELECT exchange_id FROM exchanges WHERE name = 'amberquay.example')
