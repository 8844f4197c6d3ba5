"""Reports and jobs. Each public function takes (spark, tables_dir) and
returns a DataFrame; jobs that write also take output folders."""
