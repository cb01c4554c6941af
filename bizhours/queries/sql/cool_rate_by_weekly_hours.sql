SELECT band_hours, count(DISTINCT business_id) AS businesses, count(review_id) AS reviews,
       count(*) FILTER (cool > 0) AS cool_reviews,
       cool_reviews / nullif(count(review_id), 0) AS cool_share,
       avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars
FROM (SELECT business_id, (max(open_seconds) // 43200 * 12)::INTEGER AS band_hours
      FROM listings WHERE hours IS NOT NULL GROUP BY business_id)
LEFT JOIN reviews USING (business_id)
GROUP BY band_hours
