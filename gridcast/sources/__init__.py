"""Reading and writing tables, HTML table extraction and page fetching."""
