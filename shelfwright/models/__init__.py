"""Models trained on crawl data: categories, tags, prices, matches, bans and selectors."""
