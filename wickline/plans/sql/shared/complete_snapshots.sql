-- uses: parsed_pages
SELECT fetched_at FROM parsed_pages GROUP BY fetched_at HAVING count(body) = count(*)
