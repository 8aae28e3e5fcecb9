SELECT * FROM roster_items
