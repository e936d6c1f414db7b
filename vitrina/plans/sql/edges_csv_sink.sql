-- Every related-project edge as delivered, repeats included.
SELECT seed_url, other_url, other_project_id, other_title, other_price_text, other_badge FROM related_links
