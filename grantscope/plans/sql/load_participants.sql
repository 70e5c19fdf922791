SELECT * FROM participants
