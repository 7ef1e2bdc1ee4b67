SELECT DISTINCT country_code, instrument_name, page_index,
       md5(concat_ws(':', country_code, total, instrument_name, page_index)) AS page_key, page_order
FROM (${paginate_hits}) JOIN (${parts/ranked_countries}) USING (country_code)
