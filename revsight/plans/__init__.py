"""Named jobs. Each takes a session and a folder of tables and returns the
result as a lazy DataFrame; some also write their stage outputs."""
