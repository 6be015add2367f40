-- The accounts on the example roster.
SELECT user_id, first_name || ' ' || last_name AS analyst
FROM user_accounts
WHERE (lower(first_name), lower(last_name)) IN (
    ('avrel', 'brindock'), ('belisse', 'corvath'), ('cadrin', 'dulwex'), ('dessaly', 'ernvolt'),
    ('émrik', 'falvane'), ('fennix', 'gorsewick'), ('garrev', 'hulvane'), ('hespra', 'ilmquor'),
    ('ivrin', 'joskell'), ('jorvy', 'kestrane'), ('keldra', 'lumbrask'), ('lorvix', 'marrowen')
)
