"""Table and form-sheet readers."""
