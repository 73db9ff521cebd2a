-- DuckDB's levenshtein counts bytes; common accented lower-case letters are first mapped to distinct
-- unused ASCII characters (names are lower-cased, so upper-case letters and digits are free), so the
-- distance and the lengths below count characters.
WITH c AS (SELECT candidate_id, email, translate(lower(trim(coalesce(s.first_name, ''))) || ' ' || lower(trim(coalesce(s.last_name, ''))), 'ąćęłńóśźżčėįšųūžāēģīķļņäöüßéèàçõíáú', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ012345678') AS name FROM silver_candidates s WHERE email IS NOT NULL)
SELECT candidate_id, partner_id, email, similarity FROM (
  SELECT a.candidate_id, b.candidate_id AS partner_id, a.email,
    CASE WHEN greatest(length(a.name), length(b.name)) = 0 THEN 100.0
         ELSE CAST(greatest(length(a.name), length(b.name)) - levenshtein(a.name, b.name) AS DOUBLE) * 100.0
              / greatest(length(a.name), length(b.name)) END AS similarity
  FROM c a JOIN c b ON a.email = b.email AND a.candidate_id < b.candidate_id
) WHERE similarity >= 85
