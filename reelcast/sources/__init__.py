"""Reading inputs and storing outputs."""
