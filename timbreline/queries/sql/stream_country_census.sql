SELECT country_code, total, country_rank, country_rank <= 10 AS selected FROM (${parts/ranked_countries})
