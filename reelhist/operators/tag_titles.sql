-- Cleaned text, title and tags of each distinct export text, by folding the ordered rules.
WITH rules AS (
  SELECT list(struct_pack(k := key, p := project) ORDER BY rule_no) AS rs
  FROM keyword_rules WHERE key IS NOT NULL AND key <> ''),
t AS (
  SELECT raw_text, regexp_replace(raw_text, '[^\p{L}\p{N}\p{Z}\t\x{B}\f\r\x{1C}-\x{1F}\x{85}\[\]":.,/]', '', 'g') AS text
  FROM (SELECT DISTINCT text AS raw_text FROM export_rows)),
n AS (SELECT raw_text, text, substr(split_part(text, ']', 1), 2) AS reel_name FROM t),
f AS (
  SELECT n.*, list_distinct((list_reduce(rules.rs,
      lambda acc, r: CASE WHEN contains(acc.rest, r.k)
                          THEN struct_pack(rest := replace(acc.rest, r.k, ''), hits := list_append(acc.hits, r.p))
                          ELSE acc END,
      struct_pack(rest := lower(n.reel_name), hits := []::VARCHAR[]))).hits) AS projects
  FROM n, rules)
SELECT raw_text, text, reel_name,
       CASE WHEN reel_name IS NULL OR len(projects) = 0 THEN 'none'
            WHEN len(projects) = 1 THEN projects[1] ELSE 'сборник' END AS cartoon,
       CASE WHEN reel_name IS NULL OR len(projects) < 2 THEN 'none'
            ELSE array_to_string(list_sort(projects), '|') END AS cartoon_collection
FROM f
