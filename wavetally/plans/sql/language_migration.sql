SELECT * FROM language_moves
