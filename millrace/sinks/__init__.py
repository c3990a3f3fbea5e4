"""Writers: text report files and tables. None of them overwrites existing output."""
