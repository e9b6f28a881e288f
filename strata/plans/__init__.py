"""Reports and jobs over a landing folder, each a function of a session and a path."""
