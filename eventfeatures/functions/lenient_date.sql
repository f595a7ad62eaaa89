CASE WHEN regexp_full_match(trim({col}, chr(32) || chr(9) || chr(10) || chr(13)), '\d{{4}}(-\d{{1,2}}(-\d{{1,2}}([T ].*)?)?)?')
THEN try_cast(
    regexp_extract(trim({col}, chr(32) || chr(9) || chr(10) || chr(13)), '^(\d{{4}})', 1) || '-'
    || coalesce(nullif(regexp_extract(trim({col}, chr(32) || chr(9) || chr(10) || chr(13)), '^\d{{4}}-(\d{{1,2}})', 1), ''), '1') || '-'
    || coalesce(nullif(regexp_extract(trim({col}, chr(32) || chr(9) || chr(10) || chr(13)), '^\d{{4}}-\d{{1,2}}-(\d{{1,2}})', 1), ''), '1')
    AS DATE)
END
