"""Reading raw tables, publishing tables and the shared work folder."""
