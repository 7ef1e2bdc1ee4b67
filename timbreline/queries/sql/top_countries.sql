SELECT country_code, total, country_rank FROM (${parts/ranked_countries}) WHERE country_rank <= 10
