WITH listed AS (${parts/listings}) FROM (${parts/linked_listings})
