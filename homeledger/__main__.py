from homeledger.cli import main

main()
