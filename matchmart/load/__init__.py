"""Transform raw, denormalized rows into the tables of the data model."""
