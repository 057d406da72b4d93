-- uses: first_deliveries
-- The numbered lines of the files in the legacy encoding; the literal holds the characters of bytes 128 to 159.
WITH texts AS (
    SELECT source_file, ingested_at, array_to_string([
        CASE WHEN byte BETWEEN 128 AND 159
            THEN substr('€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ', byte - 127, 1) ELSE chr(byte) END
        FOR byte IN [('0x' || digits)::INT FOR digits IN regexp_extract_all(hex(contenu), '..')]
    ], '') AS body
    FROM first_deliveries
    WHERE regexp_matches(source_file, '^(CLIENTS_AS400|CMDES_AS400|releve_bancaire)_') AND octet_length(contenu) > 0
), split AS (
    SELECT source_file, ingested_at,
    regexp_split_to_array(regexp_replace(body, '\r?\n$', ''), '\r?\n') AS lines FROM texts
)
SELECT source_file, ingested_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split
