SELECT *, country_share / world_share AS quotient
FROM (SELECT country_code, instrument, count(*) AS hits,
             count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS country_share,
             sum(count(*)) OVER (PARTITION BY instrument) / sum(count(*)) OVER () AS world_share
      FROM (${parts/credits}) JOIN (${candidate_recordings}) USING (source_rank) GROUP BY country_code, instrument)
