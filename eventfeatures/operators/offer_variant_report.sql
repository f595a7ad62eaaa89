-- Offer strings sharing a canonical form (NFC, trimmed of spaces and tabs, lower case).
WITH ev AS ({events}),
o AS (
    SELECT value_prop, lower(trim(nfc_normalize(value_prop), ' ' || chr(9))) AS canonical,
        CAST(count(*) AS BIGINT) AS rows
    FROM ev WHERE value_prop IS NOT NULL GROUP BY value_prop
)
SELECT value_prop, canonical, rows FROM o
WHERE canonical IN (SELECT canonical FROM o GROUP BY canonical HAVING count(*) >= 2)
