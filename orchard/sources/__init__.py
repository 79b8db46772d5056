"""Where rows come from: catalog tables, folders of files, raw text, JDBC."""
