"""Country rankings scraped from web pages, and prevalence by ranking tier."""
