SELECT country_code, source_rank
FROM recording_corpus JOIN (${parts/placements}) USING (source_rank) JOIN candidate_countries USING (country_code)
WHERE len(instruments) > 0
