"""DataFrame operators: current versions, cleansing rules, marts, marks, upserts and table history."""
