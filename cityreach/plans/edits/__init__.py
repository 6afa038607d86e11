"""Jobs that apply map edits to stored tables and analyse the edit history."""
