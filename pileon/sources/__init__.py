"""Landing table readers, storage for the bot's tables, and CSV import and export."""
