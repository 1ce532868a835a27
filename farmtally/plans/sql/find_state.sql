SELECT asked, ignore_case, state, state_ansi
FROM (VALUES ('keldray', true), ('FENWALLA', false), ('Fenwalla', false)) AS lookups(asked, ignore_case)
JOIN state_lookup ON asked = CASE
    WHEN ignore_case THEN translate(state, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') ELSE state
END
