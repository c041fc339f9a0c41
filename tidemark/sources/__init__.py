"""Reading line feeds as tables or file streams, and writing results."""
