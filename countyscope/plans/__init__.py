"""Domain pipelines: outages, facilities, indicators, temperatures, the county table and models."""
