-- The column score_text as a number, null if it is junk.
CASE WHEN regexp_full_match(score_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  THEN try_cast(trim(score_text, ' ') AS DOUBLE) END
