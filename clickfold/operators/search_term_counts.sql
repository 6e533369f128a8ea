-- uses: search_fact
-- The 20 most frequent search words outside the English stop-word list.
WITH w AS (
    SELECT unnest(regexp_extract_all(lower(search_text), '[\pL\pM\p{Nd}]+')) AS word
    FROM search_fact WHERE search_text IS NOT NULL
)
SELECT word, count(*) AS occurrences FROM w
WHERE word NOT IN ('a','about','above','after','again','against','all','am','an','and','any','are','as','at','be',
  'because','been','before','being','below','between','both','but','by','can','could','did','do','does','doing',
  'down','during','each','few','for','from','further','had','has','have','having','he','her','here','hers',
  'herself','him','himself','his','how','i','if','in','into','is','it','its','itself','just','me','more','most',
  'my','myself','no','nor','not','now','of','off','on','once','only','or','other','our','ours','ourselves','out',
  'over','own','same','she','should','so','some','such','than','that','the','their','theirs','them','themselves',
  'then','there','these','they','this','those','through','to','too','under','until','up','very','was','we','were',
  'what','when','where','which','while','who','whom','why','will','with','you','your','yours','yourself','yourselves')
GROUP BY word ORDER BY occurrences DESC, word LIMIT 20
