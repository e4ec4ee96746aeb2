"""HTTP GET requests over tables of URLs: JSON APIs, downloads, retries and downstream jobs."""
