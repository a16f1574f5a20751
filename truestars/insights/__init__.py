"""Analytics on deduplicated reviews and scored products: content, timing, reviewers, dashboards."""
