SELECT * FROM participant_items
