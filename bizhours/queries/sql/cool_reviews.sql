SELECT review_id, business_id, cool FROM reviews WHERE cool > 0
