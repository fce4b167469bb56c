"""Player-level reports on passing, receiving, rushing and participation."""
