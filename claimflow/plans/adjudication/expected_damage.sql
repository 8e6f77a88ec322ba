-- The photo label that bears out each reported severity.
SELECT * FROM (VALUES
    ('Total Loss', 'major'), ('Major Damage', 'minor'),
    ('Minor Damage', 'ok'), ('Trivial Damage', 'ok')
) AS pairs (severity, expected_label)
