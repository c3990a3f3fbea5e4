"""Reports as DataFrame -> DataFrame functions over landed feeds."""
