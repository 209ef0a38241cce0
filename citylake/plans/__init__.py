"""Jobs: the library's queries over a folder of tables, and SQL that checks them."""
