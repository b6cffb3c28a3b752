-- Each rule classified by the first failing check, else live.
SELECT r.rule_no, r.key, r.project,
  CASE WHEN r.key IS NULL OR r.key = '' THEN 'empty'
       WHEN regexp_replace(r.key, '[^\p{L}\p{N}\p{Z}\t\x{B}\f\r\x{1C}-\x{1F}\x{85}\[\]":.,/]', '', 'g') <> r.key OR lower(r.key) <> r.key THEN 'unmatchable'
       WHEN EXISTS (SELECT 1 FROM keyword_rules e WHERE e.rule_no < r.rule_no AND e.key = r.key) THEN 'repeated'
       WHEN EXISTS (SELECT 1 FROM keyword_rules e WHERE e.rule_no < r.rule_no AND e.key <> '' AND contains(r.key, e.key)) THEN 'shadowed'
       ELSE 'live' END AS status
FROM keyword_rules r
